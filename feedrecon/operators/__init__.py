"""Generic ``DataFrame -> DataFrame`` operators, free of emissions codes."""

from feedrecon.operators.analysis import approx_percentiles, share_of_total, top_k
from feedrecon.operators.filters import (
    equals_all,
    feed_filter,
    key_pair_predicate,
    level_filter,
    split_rows,
    stamp,
)
from feedrecon.operators.quality import (
    check_rollup,
    count_not_ok,
    count_rows,
    not_null_failures,
    relationship_failures,
    single_value_check,
    sum_parts,
)
from feedrecon.operators.reshape import collapse_repeats, flatten_series, union_all
from feedrecon.operators.schema import aligned_subtract, conform, grouped_sum_zero
from feedrecon.operators.upsert import (
    first_and_latest_per_key,
    latest_per_key,
    merge_keep,
    merge_overwrite,
)
from feedrecon.operators.windows import (
    add_trends,
    centered_moving_avg,
    dense_rank_desc,
    lag_delta,
    running_total,
)

__all__ = [
    "add_trends", "aligned_subtract", "approx_percentiles", "centered_moving_avg",
    "check_rollup", "collapse_repeats", "conform", "count_not_ok", "count_rows",
    "dense_rank_desc", "equals_all", "feed_filter", "first_and_latest_per_key",
    "flatten_series", "grouped_sum_zero", "key_pair_predicate", "lag_delta", "latest_per_key",
    "level_filter", "merge_keep", "merge_overwrite", "not_null_failures",
    "relationship_failures", "running_total", "share_of_total", "single_value_check",
    "split_rows", "stamp", "sum_parts", "top_k", "union_all",
]
