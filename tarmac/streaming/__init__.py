"""Streaming jobs that incrementally update stored tables.

Each `start_*` function takes input streams and a folder for its checkpoint and tables, and returns
the running query. By default the query stops after processing all available data; pass a trigger
interval as `every` to keep it running. The matching `stream_*` function processes all available
data in a data folder and returns the result. When restarted on the same folder, a job resumes from
its checkpoint without double counting.

Only the burst and notice streams set a watermark. All others accept arbitrarily late data.
"""
