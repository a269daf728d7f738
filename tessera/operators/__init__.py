"""Reusable DataFrame operators."""

from tessera.operators.joins import lookup
from tessera.operators.quantiles import quartiles
from tessera.operators.running import prior_max
from tessera.operators.topn import top_n

__all__ = ["lookup", "prior_max", "quartiles", "top_n"]
