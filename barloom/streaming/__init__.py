"""Tables maintained by Structured Streaming.

No job uses a watermark, because vendors correct bars years later and late data must never be dropped.
Each job stores its checkpoint and tables under one ``state_dir``, and resumes from there on restart.
"""
