"""Whole jobs over the engine's tables, each a function of ``(spark, tables_dir)``.

The DuckDB SQL that states what each checkable job returns lives in ``sql/``
beside these modules; the tests compare every such job with it.
"""
