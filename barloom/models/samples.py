"""Model inputs: feature and label column specs, and their array representation."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.operators.series import DAILY, Series


class Sample(NamedTuple):
    """Ordered rows of a single series, held as arrays."""

    order: pa.ChunkedArray
    features: np.ndarray
    labels: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.labels)

    @property
    def has_both_classes(self) -> bool:
        """Whether the labels include both classes, as required for training."""
        return 0 < self.labels.sum() < self.size

    def where(self, mask: np.ndarray) -> "Sample":
        """Return the rows where ``mask`` is true."""
        return Sample(self.order.filter(mask), self.features[mask], self.labels[mask])


@dataclass(frozen=True)
class ModelSpec:
    """Input columns for one model per ``series``: finite-valued ``features`` and a 0/1 ``label``.

    A feature column may hold arrays, provided they have the same length within each series.
    """

    features: tuple[str, ...]
    label: str
    series: Series = DAILY

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature and label columns required for training."""
        return (*self.features, self.label)

    def sample(self, table: pa.Table) -> Sample:
        """Convert one series' Arrow table to a :class:`Sample`."""
        columns = map(table.column, self.features)
        arrays = [
            to_matrix(values) if pa.types.is_list(values.type) else values.to_numpy()
            for values in columns
        ]
        features = np.column_stack(arrays).astype(float, copy=False)
        return Sample(table[self.series.order], features, table[self.label].to_numpy())

    def split(self, table: pa.Table) -> tuple[Sample, Sample]:
        """Split one series into training and test samples using ``is_test``."""
        sample = self.sample(table)
        is_test = table["is_test"].to_numpy()
        return sample.where(~is_test), sample.where(is_test)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * num_columns, matrix.ravel()
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
