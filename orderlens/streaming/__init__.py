"""Structured Streaming jobs: raw tables read as streams, per-order state kept current.

Per-order reductions (items, payments, first review) and zip centroids are streaming
aggregations whose state lives in the checkpoint; each micro-batch emits the keys it
changed into an update log. The fact table and the figures built on it are assembled
from the latest state of each key, so a late child row updates its order.
"""
