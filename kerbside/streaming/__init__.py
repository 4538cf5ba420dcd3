"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

No job sets a watermark by default: late data is never dropped, and the result is independent of input order and
batch boundaries. Each job stops after processing all available input or, with `live=True`, polls for new files
every minute. Rerunning a job with the same `store_dir` resumes from its checkpoint.
"""
