-- Creation and due times as ISO text and French dates.
SELECT id,
       strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%dT%H:%M:%S.000Z') AS created_iso,
       strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y') AS created_fr,
       strftime(make_timestamp(due_date * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS due_iso,
       coalesce(strftime(make_timestamp(due_date * 1000), '%d/%m/%Y'), '') AS due_fr
  FROM tasks
