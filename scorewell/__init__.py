"""Batch ingestion and reporting on Spark for student exam scores and daily market bars.

The package is organised by role:

* ``sources``   -- reading files, tables, literal rows and quote providers; safe table refreshes.
* ``functions`` -- column expressions shared by the jobs (dates, missing values).
* ``operators`` -- DataFrame -> DataFrame building blocks (column cleaning, reshaping,
  deduplication, lookup joins, upload-line validation).
* ``plans``     -- the reports and refresh jobs, each a function of a session and a folder of tables.
* ``streaming`` -- Structured Streaming versions of the refresh and counting jobs.
* ``storage``   -- where stored tables and checkpoints live, read from the session's settings.
* ``cli``       -- ``python -m scorewell JOB TABLES_DIR`` runs any job.
"""

__version__ = "0.1.0"
