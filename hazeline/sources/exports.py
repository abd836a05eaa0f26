"""The export directory that the dashboard reads.

Each table is a directory of part files whose names follow the sort order, so no task has to hold
the whole table. Clients look up the part files in an index at a fixed path: `manifest.json` for
tables published together, and `NAME/index.json` for a table published on its own, such as wind.

Each table alternates between two slots. A new version is written to the inactive slot, and the
index is then replaced atomically. If a publish fails at any point, the index still references
only complete data, and the next publish overwrites the partial output.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from hazeline import schemas
from hazeline.functions.times import format_timestamp, to_utc
from hazeline.schemas import STRING, TIMESTAMP, schema
from hazeline.session import run_in_parallel, create_small_dataframe
from hazeline.sources.csv_files import read_csv, write_csv
from hazeline.sources.files import Location, ScratchFolder
from hazeline.sources.lease import Lease
from hazeline.sources.tables import track_row_count

MANIFEST_NAME = "manifest.json"
INDEX_NAME = "index.json"
_NULL = "NA"

# Versions written by this run, keyed by the path of their first part file. They are deleted once
# superseded. A version from an earlier run remains until the next publish reuses its slot.
_own_editions: dict[str, ScratchFolder] = {}


@dataclass(frozen=True)
class Artifact:
    """A published table. The extension in its name determines the file format."""

    name: str
    columns: StructType
    order: tuple[str, ...]

    @property
    def is_parquet(self) -> bool:
        """Whether the artifact is stored as Parquet rather than CSV."""
        return self.name.endswith(".parquet")

    @property
    def time_columns(self) -> list[str]:
        """The timestamp columns, which are formatted as strings in CSV output."""
        return [field.name for field in self.columns if field.dataType == TIMESTAMP]


# The dashboard depends on these artifact names.
LATEST = Artifact("latest.csv", schemas.LATEST, ("sn",))
STATUS = Artifact("status.csv", schemas.STATUS, ("sn",))
HISTORY = Artifact("hourly_30d.csv", schemas.HISTORY, ("sn", "hour_utc"))
FEED = Artifact("app_feed.parquet", schemas.MINUTE_FEED, ("sn", "timestamp"))
FEED_CSV = Artifact("app_feed.csv.gz", schemas.MINUTE_FEED, ("sn", "timestamp"))
WIND_FEED = Artifact("wind_30d.parquet", schemas.WIND_FEED, ("sn", "timestamp"))


class ExportFolder:
    """Publishes artifacts and reads them back as a client would see them."""

    def __init__(self, folder: Location) -> None:
        self.folder, self.spark = folder, folder.spark

    def publish(self, artifact: Artifact, rows: DataFrame, as_of: datetime) -> int:
        """Replace one artifact without affecting the others and return its row count."""
        with self._edition(self._own_index(artifact), {artifact: rows}, as_of) as index:
            return index["rows"][artifact.name]

    @contextmanager
    def publishing(
        self, artifact_dfs: Mapping[Artifact, DataFrame], as_of: datetime
    ) -> Iterator[dict[str, Any]]:
        """Write several artifacts, yield their manifest and commit it if the block succeeds."""
        with self._edition(
            self.folder / MANIFEST_NAME, artifact_dfs, as_of
        ) as manifest:
            yield manifest

    def announce(self, index_file: Location, content: dict[str, Any]) -> None:
        """Atomically replace the index to point clients at a fully written version."""
        index_file.write_json(content)

    def announcement(self, artifact: Artifact) -> dict[str, Any]:
        """Return the latest index that lists the artifact."""
        indexes = (
            self._own_index(artifact).read_json(),
            (self.folder / MANIFEST_NAME).read_json(),
        )
        matching = [
            index for index in indexes if artifact.name in index.get("parts", {})
        ]
        if not matching:
            raise FileNotFoundError(
                f"{artifact.name} was never published in {self.folder.path}"
            )
        return max(matching, key=lambda index: index["generated_utc"])

    def read(self, artifact: Artifact) -> DataFrame:
        """Read the published rows without a directory listing. CSV timestamps remain strings."""
        parts = self.announcement(artifact)["parts"][artifact.name]
        paths = [(self.folder / artifact.name / part).path for part in parts]
        if artifact.is_parquet:
            return self.spark.read.schema(artifact.columns).parquet(*paths)
        types = {field.name: field.dataType for field in artifact.columns}
        csv_schema = schema(**types | dict.fromkeys(artifact.time_columns, STRING))
        # Serial numbers are never null, so a null here means the serial equals the null marker.
        return read_csv(self.spark, paths, csv_schema, _NULL).fillna({"sn": _NULL})

    def read_manifest(self) -> DataFrame:
        """Return the manifest as a single-row DataFrame, or an empty one if it is missing."""
        manifest = (self.folder / MANIFEST_NAME).read_json()
        return create_small_dataframe(
            self.spark, [manifest] if manifest else [], schemas.MANIFEST
        )

    def _own_index(self, artifact: Artifact) -> Location:
        return self.folder / artifact.name / INDEX_NAME

    @contextmanager
    def _edition(
        self,
        index_file: Location,
        artifact_dfs: Mapping[Artifact, DataFrame],
        as_of: datetime,
    ) -> Iterator[dict[str, Any]]:
        names = [artifact.name for artifact in artifact_dfs]
        prefix = index_file.name.removesuffix(".json")
        with Lease(self.folder.with_suffix(".notes") / f"{prefix}-{names[0]}").held():
            old_index = index_file.read_json()
            slot = (
                f"{prefix}-b"
                if old_index.get("edition") == f"{prefix}-a"
                else f"{prefix}-a"
            )
            folders = {name: ScratchFolder(self.folder / name, slot) for name in names}
            write_tasks = [
                partial(_write, a, df, folders[a.name])
                for a, df in artifact_dfs.items()
            ]
            row_counts = run_in_parallel(self.spark, *write_tasks)
            parts = {
                name: sorted(f"{slot}/{part.name}" for part in folder.glob("part-*"))
                for name, folder in folders.items()
            }
            new_index = {
                "generated_utc": f"{to_utc(as_of):%Y-%m-%dT%H:%M:%SZ}",
                "edition": slot,
                "artifacts": names,
                "rows": dict(zip(names, row_counts)),
                "parts": parts,
            }
            yield new_index
            self.announce(index_file, new_index)
            _own_editions.update(zip(self._first_parts(new_index), folders.values()))
            for superseded in _own_editions.keys() & self._first_parts(old_index):
                _own_editions.pop(superseded).discard()

    def _first_parts(self, index: Mapping[str, Any]) -> list[str]:
        return [
            (self.folder / name / p[0]).path
            for name, p in index.get("parts", {}).items()
        ]


def _write(artifact: Artifact, rows: DataFrame, folder: Location) -> int:
    observation = Observation()
    sorted_df = track_row_count(
        rows.select(artifact.columns.names).orderBy(*artifact.order), observation
    )
    if artifact.is_parquet:
        sorted_df.write.parquet(folder.path, mode="overwrite", compression="zstd")
    else:
        csv_df = sorted_df.withColumns(
            {name: format_timestamp(name) for name in artifact.time_columns}
        )
        write_csv(
            csv_df.write.mode("overwrite"),
            folder.path,
            _NULL,
            artifact.name.endswith(".gz"),
        )
    return observation.get.get("rows", 0)
