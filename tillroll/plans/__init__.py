"""Build plans: the model graph and the scheduled builds that write it."""

from tillroll.plans.graph import ModelGraph

__all__ = ["ModelGraph"]
