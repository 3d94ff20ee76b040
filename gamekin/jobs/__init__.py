"""Job entry points. Every job takes a session and the input table directory, and returns its result.

Jobs that write output also take ``out_dir``. Pass the same directory again to overwrite or reuse the output of an
earlier run. If omitted, the job writes to a new directory under ``spark.checkpoint.dir``. Some jobs take ``catalog``,
the path of a saved catalog (such as a refreshed one) to use instead of the ``games`` table.
"""
