"""larkspur: warehouse data work expressed as Spark DataFrame jobs.

The library turns raw warehouse inputs -- staged file lines, HR snapshots, nested
JSON documents, boundary points, query and access logs, tag histories and payment
extracts -- into reports, loads and masked views.  Every job is a function that
takes DataFrames (or a folder of Parquet tables) and returns a DataFrame, so
Catalyst plans the whole job and the work runs on the executors.

Subpackages:

* ``sources``   -- reading tables, staged files and JSON documents
* ``functions`` -- column expressions (date parsing, fingerprints, levels, UDFs)
* ``operators`` -- reusable DataFrame operators (change capture, numbering,
  tag resolution, masking, spatial join, connected components, loading)
* ``plans``     -- the named jobs over the warehouse tables
* ``streaming`` -- Structured Streaming jobs with restartable state
"""

__version__ = "0.1.0"
