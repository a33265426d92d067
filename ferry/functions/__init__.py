"""Column expressions shared by the operators: names, types, filters and sampling keys."""

from ferry.functions.joins import keep_keys, small_enough
from ferry.functions.names import folder_path, folder_path_col, mount_root, quoted, target_name
from ferry.functions.predicates import name_filter
from ferry.functions.sampling import check_pct, draw_key, exact_rank, keep_rank, quota
from ferry.functions.types import MAPPED_TYPES, TYPE_MAP, base_target_type, cast_can_fail, target_type

__all__ = [
    "MAPPED_TYPES",
    "TYPE_MAP",
    "base_target_type",
    "cast_can_fail",
    "check_pct",
    "draw_key",
    "exact_rank",
    "folder_path",
    "folder_path_col",
    "keep_keys",
    "keep_rank",
    "mount_root",
    "name_filter",
    "quota",
    "quoted",
    "small_enough",
    "target_name",
    "target_type",
]
