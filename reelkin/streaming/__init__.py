"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output, files_per_batch)``, processes all available files and
returns the current result. Rerunning with the same ``output`` resumes from the checkpoint.

Arbitrarily late events are accepted, so state cannot be evicted by a watermark. Store it on disk using the
RocksDB state store provider configured by :func:`reelkin.session.build_session`.
"""
