"""Streaming jobs. Each reads one input table as a file stream and incrementally updates an output table.

A job restarted with the same ``output_dir`` resumes where it stopped. Results do not depend on
batch boundaries or arrival order, and late data is always accepted, so the jobs set no watermark.
"""
