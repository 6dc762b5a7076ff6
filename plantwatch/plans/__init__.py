"""Table builds, refresh jobs and analyses.

Every query has a DataFrame form (taking silver or gold DataFrames) and a
``(spark, raw_dir)`` form that builds the layers from a folder of landed
tables with :class:`plantwatch.plans.layers.Layers`.
"""
