"""Named reports and jobs, one module per area of the shop.

Each report is a function of DataFrames (plus parameters) returning a
DataFrame; ``run_<name>(spark, folder)`` reads the tables of a data
folder and calls it with its default parameters.
"""
