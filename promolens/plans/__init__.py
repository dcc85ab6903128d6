"""Composed jobs: each public function takes (spark, data_dir) and returns a result DataFrame.

`data_dir` is a folder holding the delivered tables (`pos_week.parquet`,
`src_shard.parquet`, `pos_restate.parquet`, `segment_map.parquet`).
"""
