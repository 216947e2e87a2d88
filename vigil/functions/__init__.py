"""Column expressions shared by the operators."""

from vigil.functions.numeric import app_round, clamp, half_up, weighted_mean, whole
from vigil.functions.parse import (answer_map, is_json, is_json_object, json_kind, lenient_int, string_array,
                                   text_timestamp)

__all__ = ["app_round", "clamp", "half_up", "weighted_mean", "whole", "answer_map", "is_json", "is_json_object",
           "json_kind", "lenient_int", "string_array", "text_timestamp"
           ]
