"""worklens: Spark jobs over project and task tracker data.

The tracker stores accounts (``users``) that own projects, projects that hold
tasks, change requests, login attempts and HTTP requests. This package turns
those tables into role-scoped reports, listings, validated bulk changes and
abuse-detection replays, all as lazy DataFrame pipelines.

Layout:

* ``sources``    typed reads of exports and logs, table writers, JSON export
* ``functions``  column expressions (times, e-mails, text, URL rules)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      nested reports and the ``(spark, folder)`` job entry points
* ``streaming``  continuous versions of the log replays and status moves
"""

from worklens.model import AS_OF, Snapshot, Viewer

__all__ = ["AS_OF", "Snapshot", "Viewer"]
