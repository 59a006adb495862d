"""Plan-versus-actual reporting for revenue and operating expense, as Spark jobs."""

from plangap.areas import OPEX, REVENUE, Area
from plangap.model import Book, Model

__all__ = ["OPEX", "REVENUE", "Area", "Book", "Model"]
