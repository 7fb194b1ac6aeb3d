"""Prebuilt jobs composed from the library's sources, operators and sinks.

Reports and exports take ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and return a
DataFrame. Ingestion jobs take a source and an :class:`~millrace.plans.output.Output`, and are safe to
rerun.
"""
