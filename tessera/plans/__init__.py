"""Warehouse jobs.  Each public function of the form ``name(spark, data_dir)``
reads the raw tables of ``data_dir`` and returns one published table."""
