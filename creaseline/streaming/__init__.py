"""Tables maintained by Structured Streaming.

Late events are always accepted, so no watermarks are used. A job's tables and checkpoint share one folder; restarting
the job on that folder resumes from the checkpoint.
"""
