"""Keyed merge-on-read tables whose write cost scales with the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sinks.sliced_table import PartitionedTable, with_partition_column

# A layer is merged with all newer layers once their combined row count reaches this fraction of its own.
MERGE_RATIO = 0.5


class LayeredTable:
    """An LSM-style table that writes each batch as a layer. ``merge_func`` reduces several layers to one row per key.

    Layers are merged as they grow, which keeps both the layer count and the write amplification logarithmic. Each
    layer is a partition named ``<first batch>-<last batch>``. A layer whose batch range is contained in another's is
    left over from a merge and is never read, so an interruption at any point neither loses nor duplicates rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        merge_func: Callable[[DataFrame], DataFrame],
    ):
        self.storage = PartitionedTable(spark, name)
        self._resolve = merge_func
        self._sizes: dict[str, int] = {}

    def exists(self) -> bool:
        return self.storage.exists()

    def read(self) -> DataFrame:
        layers = self._layers()
        return (
            self.storage.read(layers)
            if len(layers) == 1
            else self._resolve(self.storage.read(layers))
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch with one row per key. Batches must arrive in order; one that is already stored is skipped."""
        if not self.exists() or all(
            _parse_batch_range(layer)[1] < batch_id for layer in self._layers()
        ):
            self.storage.overwrite(
                with_partition_column(batch_df, F.lit(f"{batch_id}-{batch_id}"))
            )
        layers = self._layers()
        if len(layers) > 1 and len(layers_to_merge := self._due_for_merge(layers)) > 1:
            merged_layer = f"{_parse_batch_range(layers_to_merge[0])[0]}-{_parse_batch_range(layers_to_merge[-1])[1]}"
            self.storage.overwrite(
                with_partition_column(
                    self._resolve(self.storage.read(layers_to_merge)),
                    F.lit(merged_layer),
                )
            )
        self.storage.drop(set(self.storage.slices()).difference(self._layers()))

    def _layers(self) -> list[str]:
        """Return the partition names of the active layers, oldest first."""
        layers = []
        for partition in sorted(
            self.storage.slices(),
            key=lambda name: (
                _parse_batch_range(name)[0],
                -_parse_batch_range(name)[1],
            ),
        ):
            if (
                not layers
                or _parse_batch_range(partition)[1] > _parse_batch_range(layers[-1])[1]
            ):
                layers.append(partition)
        return layers

    def _due_for_merge(self, layers: list[str]) -> list[str]:
        size_by_layer = self._sizes | self.storage.sizes(
            layer for layer in layers if layer not in self._sizes
        )
        self._sizes = {layer: size_by_layer.get(layer, 0) for layer in layers}
        sizes = list(self._sizes.values())
        return next(
            (
                layers[i:]
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= MERGE_RATIO * size
            ),
            [],
        )


def _parse_batch_range(layer: str) -> tuple[int, int]:
    first, last = layer.split("-")
    return int(first), int(last)
