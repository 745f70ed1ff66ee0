"""Runnable jobs and reports.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take ``output_dir``, and jobs that select features or train models take ``options``. The default options
configure a full run; :mod:`reelcast.plans.quick` provides variants with fewer boosting rounds.
"""
