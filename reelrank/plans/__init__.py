"""Batch jobs.

Each job takes a session and the folder of input tables, does its reading and writing through a `Workspace`,
and returns its result as a DataFrame. Where SQL can state that result, it lies in `sql/` under the job's name.
"""
