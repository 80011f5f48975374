"""Structured Streaming jobs: the incremental forms of the usage, alert, audit, reply
and archive jobs. Each reads its raw table as a file stream, keeps progress in a
checkpoint below the shared folder, and maintains an output table that a restart
resumes without losing or repeating rows."""
