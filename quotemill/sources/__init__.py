"""Readers that parse delivered files and source tables into typed rows.

Each file *delivery* is a row of ``(file_id, path, modified_at, content)``, read from a table or a landing
directory. The ``inspect`` functions return one row per recognized delivery and report invalid files in
``error_message``, so a bad file never fails a job.
"""
