"""Normalize wide, denormalized tables on Spark and verify that the decomposition is lossless."""

from formwright.model import (
    BrokenDeclarations,
    Declarations,
    Dependency,
    Finding,
    MultivaluedDependency,
    NormalForm,
    Relation,
)
from formwright.plans.normalize import Normalization, normalize, normalize_csv
from formwright.plans.stages import Output
from formwright.sources.csv_scan import read_csv
from formwright.sources.store import TableStore

__all__ = [
    "BrokenDeclarations",
    "Declarations",
    "Dependency",
    "Finding",
    "MultivaluedDependency",
    "NormalForm",
    "Normalization",
    "Output",
    "Relation",
    "TableStore",
    "normalize",
    "normalize_csv",
    "read_csv",
]
