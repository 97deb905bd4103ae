"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its checkpoint and tables, and returns its stored
result. By default it processes all available input and stops; calling it again with the same folder
resumes from the checkpoint. Given a trigger interval such as `every="30 seconds"`, it keeps running.

Results do not depend on micro-batch boundaries, batch order or restarts.
"""
