"""Column expressions shared by the operators and jobs."""

from lifebook.functions import dates, decimals, text

__all__ = ["dates", "decimals", "text"]
