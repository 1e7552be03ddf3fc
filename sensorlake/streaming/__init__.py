"""Structured Streaming jobs: raw lines arrive as files in a landing folder.

* ``sources``      the landing-folder stream of raw lines, in arrival order
* ``state``        per-event-id state kept across micro-batches (first claim, first valid row)
* ``raw_stream``   raw validation while lines stream in: counters, valid and quarantine sinks
* ``silver_stream`` Bronze lines to deduplicated Silver, and anomaly alerts from Silver
* ``gold_stream``  hourly Gold from the Silver stream, open-ended or watermarked
* ``device_state`` each device's latest reading and reading count

Every job checkpoints progress and state under a caller-given folder; restarting with
the same folder resumes where the last committed micro-batch ended.
"""
