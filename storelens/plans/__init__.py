"""Reports and batch jobs.  Each report is a function of DataFrames; each has
a ``run_<name>(spark, folder)`` twin that reads the shop tables of a folder."""
