"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all new files and then stops. Progress is checkpointed in ``out_dir``, so rerunning
with the same folder picks up new files, or resumes after a failure, without losing or duplicating rows.
Arbitrarily late data is accepted, so a watermark cannot bound the state store. State is kept in stored
tables instead. Each batch only appends to them and reads only the affected partitions.
"""
