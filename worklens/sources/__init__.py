"""Typed reads of exports, change sets and logs; table and JSON writers."""
