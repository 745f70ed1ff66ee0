"""Replay stored tables through a streaming job, to backfill or to test checkpoint recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from reelcast.concurrency import map_concurrently
from reelcast.sources.files import FileSystem
from reelcast.sources.inputs import Inputs, read_stream
from reelcast.sources.store import Store
from reelcast.sources.workspace import new_scratch_path
from reelcast.streaming.jobs import StreamingJob


class StreamReplay:
    """Splits tables into random batches (waves), so rows arrive out of order and duplicates span batches.

    Only ``columns`` are copied; the others are null in the stream.
    """

    def __init__(
        self,
        inputs: Inputs,
        tables: Sequence[str],
        columns: Sequence[str] = ("*",),
        n_waves: int = 3,
        seed: int = 0,
    ):
        self._spark = inputs.spark
        self._files = FileSystem(self._spark)
        self._folder = new_scratch_path(self._spark, "replay")
        self._tables = tables
        self._n_waves = n_waves

        def stage_table(table: str) -> None:
            staged_df = (
                inputs.table(table)
                .select(*columns)
                .withColumn("wave", floor(rand(seed) * n_waves))
            )
            staged_df.write.partitionBy("wave").parquet(
                f"{self._folder}/staged/{table}"
            )
            self._files.make_folder(f"{self._folder}/landed/{table}")

        map_concurrently(self._spark, stage_table, tables)

    def stream(self, table: str) -> DataFrame:
        return read_stream(self._spark, table, f"{self._folder}/landed/{table}")

    def run(
        self, build_job: Callable[[Store], StreamingJob], store: Store
    ) -> DataFrame:
        """Process one wave at a time, restarting the job from its checkpoint for each, and return its output.

        A replay always starts from empty state, so it writes to its own new version of ``replay`` in ``store``.
        """
        with store.new_version("replay") as path:
            job = build_job(Store(self._spark, path))
            for wave in range(self._n_waves):
                self._land(wave)
                job.writer.trigger(availableNow=True).start().awaitTermination()
        return job.result()

    def _land(self, wave: int) -> None:
        for table in self._tables:
            staged_path = f"{self._folder}/staged/{table}/wave={wave}"
            if self._files.exists(staged_path):
                self._files.move(staged_path, f"{self._folder}/landed/{table}/{wave}")
