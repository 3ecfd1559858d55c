"""Write-ahead journal that guarantees at-most-once delivery, even when Spark retries a task.

A lane's calls are sent in a fixed order, so progress is a single offset: the high-water mark, which is encoded in every
file name. An attempt registers as the lane's owner, reads the mark from one directory listing, and writes a claim
before each batch of calls. It sends them only if it is still the newest owner after that write. A later attempt is
therefore either detected in time or sees the claim. This requires storage with list-after-write consistency.
"""

import sys
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IN_DOUBT = "in_doubt"

ENTRY_SCHEMA = pa.schema(
    {
        "operation": pa.string(),
        "request_id": pa.int64(),
        "attempt": pa.string(),
        "logged_at": pa.timestamp("us", "UTC"),
        "correlation_id": pa.string(),
        "state": pa.string(),
        "waited_us": pa.int64(),
        "upstream_status": pa.int32(),
        "response_body": pa.string(),
        "transport_error": pa.string(),
        "elapsed_ns": pa.int64(),
    }
)

CLAIMS_PER_SEGMENT = 256
SEGMENT_BYTES = 32 << 20

_ENTRY_STRUCT = pa.struct(ENTRY_SCHEMA)
_WRITE_BUFFER_BYTES = 64 << 10
# Claim files are small and short-lived, so compression would cost more than it saves.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


class LaneJournal:
    """Journal writer for one task attempt on one lane.

    Each claim is a small file that also holds the responses to the previous claim. The attempt compacts its own claims
    into a segment when they reach a count or size limit, and when it ends. Only a crashed or superseded attempt leaves
    claim files behind.
    """

    def __init__(self, filesystem: FileSystem, folder: str):
        self.storage = filesystem
        self.folder = folder
        self.owners = f"{folder}/_owners"
        filesystem.create_dir(self.owners)
        self.attempt = f"{len(self._names(self.owners)):06d}{uuid.uuid4().hex}"
        filesystem.open_output_stream(f"{self.owners}/{self.attempt}").close()
        self.mark = max(
            (
                int(name.split("-")[0])
                for name in self._names(folder)
                if name[0].isdigit()
            ),
            default=0,
        )
        self._claims: list[str] = []
        self._settled: list[pa.RecordBatch] = []
        self._open: list[dict] = []
        self._held_bytes = 0

    def claim(self, calls: list[dict]) -> list[dict]:
        """Claim the calls after the high-water mark and return an entry for each, in doubt until the caller updates it.

        Updates are persisted only if made before the next claim or compaction.
        """
        if len(self._claims) >= CLAIMS_PER_SEGMENT or self._held_bytes >= SEGMENT_BYTES:
            self.compact()
        claim_fields = {
            "attempt": self.attempt,
            "logged_at": time.time_ns() // 1000,
            "state": IN_DOUBT,
        }
        entries = [call | claim_fields for call in calls]
        batch = _to_record_batch(self._open + entries)
        self.mark += len(calls)
        self._claims.append(
            self._write("claim", [batch], **_UNCOMPRESSED_WRITE_OPTIONS)
        )
        self._settled.append(batch.slice(0, len(self._open)))
        self._open = entries
        self._held_bytes += batch.get_total_buffer_size()
        if not self._is_owner():
            raise RuntimeError("Another attempt at this task is sending the same lane.")
        return entries

    def compact(self) -> None:
        """Replace this attempt's claim files with one segment containing their entries and responses."""
        if not self._claims:
            return
        self._write("segment", [*self._settled, _to_record_batch(self._open)])
        # A newer owner may be listing the directory concurrently, and must see either the segment or the claims.
        if self._is_owner():
            for path in self._claims:
                self.storage.delete_file(path)
        self._claims, self._settled, self._open, self._held_bytes = [], [], [], 0

    def _is_owner(self) -> bool:
        return max(self._names(self.owners)) == self.attempt

    def _names(self, folder: str) -> list[str]:
        return [
            file_info.base_name
            for file_info in self.storage.get_file_info(FileSelector(folder))
        ]

    def _write(self, kind: str, batches: list[pa.RecordBatch], **options) -> str:
        """Write to a hidden file and then rename it. Readers skip dot files, so they never see a partial write."""
        name = f"{self.mark:015d}-{kind}-{self.attempt}.parquet"
        with self.storage.open_output_stream(
            f"{self.folder}/.{name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            pq.write_table(pa.Table.from_batches(batches), stream, **options)
        self.storage.move(f"{self.folder}/.{name}", f"{self.folder}/{name}")
        return f"{self.folder}/{name}"


def _to_record_batch(entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_STRUCT))
