"""Whole jobs: the refresh, its restartable and replayed forms, exports, and
one entry function per published query, each taking (spark, tables_dir)."""
