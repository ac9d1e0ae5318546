"""Structured Streaming jobs over the message topic.

Each job reads the topic from its earliest message, writes through a sink
whose progress lives in a checkpoint folder, and can be stopped and
restarted at any point: Spark records the input of each micro-batch before
running it and commits it only after the sink has written, and every sink
here is replay-safe (Spark's file sink, or ``foreachBatch`` writes that
replace their own ``batch_id`` partition).  ``trigger(availableNow=True)``
drains what is there and stops.
"""
