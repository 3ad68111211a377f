"""Column roles: which columns of a table are the features, row key and label."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace


def out_of_fold_column(feature: str, fold: int | None) -> str:
    """Return the column name of `feature` fitted with `fold` held out, or `feature` itself if `fold` is None."""
    return feature if fold is None else f"{feature}_without_fold_{fold}"


@dataclass(frozen=True)
class ColumnRoles:
    """The feature, row key and label columns of a table. Classes are encoded as 0 to `n_classes` - 1.

    A feature matrix has too many numeric features for separate columns, so they are stored in the array `vector`.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    key: str = "id"
    label: str = "class"
    n_classes: int = 3
    vector: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def classes(self) -> range:
        return range(self.n_classes)

    def keeping(self, features: Collection[str]) -> ColumnRoles:
        """Return a copy restricted to `features`, preserving the original column order."""
        if self.vector:
            raise ValueError(
                "features of a vector are picked with distributed.arrays.as_columns"
            )
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name in features),
            categorical=tuple(name for name in self.categorical if name in features),
        )
