"""scriptorium: Spark batch and streaming jobs for text corpora, request logs and XML case files.

Three families of jobs share one set of column functions and operators:

* phrase (n-gram) indexes over lines of text files,
* exact payload statistics per base URL over comma-separated request logs,
* a searchable index of legal case files: XML parsing, cleaning, entity tagging,
  field-level postings and search.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function; jobs in
``scriptorium.plans`` read a folder of Parquet tables and compose them.
"""

__version__ = "0.1.0"
