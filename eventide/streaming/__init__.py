"""Structured Streaming jobs and sinks.

Sinks write each micro-batch into its own ``batch_id=N`` folder and skip a
batch whose folder is already committed, so a micro-batch replayed after a
failure adds nothing; together with the checkpointed source offsets this
gives each input row exactly one effect.  Sinks never delete files.
"""
