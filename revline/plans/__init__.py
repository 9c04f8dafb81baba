"""Composition of the layers into builds and refreshes."""

from revline.plans.warehouse import MART_NAMES, Warehouse

__all__ = ["MART_NAMES", "Warehouse"]
