"""A log of small records in a shared folder, each added by exactly one job.

Parquet and CSV folders say nothing about which of them count, and Spark has no lock. Jobs
that share a folder therefore write down what they did, in numbered records. A record is an
empty folder whose name holds its fields, and it takes its number by one rename, which moves
it to a place that is still free or fails to. So two jobs never take the same number, and what
a job decides from the records before its own holds.

Renames of folders are atomic on HDFS and on local and network disks, not in object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import SparkSession

Record = dict[str, str]

_RECORD = re.compile(r"/(\d{12})/(\w+=[^/]*)$")


class RecordLog:
    """Records in the order of their numbers; each is a few short fields with text values."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = folder.rstrip("/")
        self.files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def read(self) -> list[Record]:
        """All records, oldest first; none where the folder does not exist."""
        found = [_RECORD.search(x.getPath().toString()) for x in self.files.globStatus(self._path("[0-9]*/*")) or []]
        return [dict(parse_qsl(name, keep_blank_values=True)) for _, name in sorted(m.groups() for m in found if m)]

    def add(self, decide: Callable[[list[Record]], Record | None]) -> Record | None:
        """Add the record that ``decide`` makes from all earlier ones, and return it.

        When another job takes the next number first, ``decide`` is asked again. Nothing is
        added where it returns None.
        """
        while True:
            seen = self.read()
            record = decide(seen)
            if record is None or self._take(len(seen) + 1, record):
                return record

    def _take(self, number: int, record: Record) -> bool:
        """Move the record to its number; false when that is taken."""
        name, draft = urlencode(record | {"by": uuid.uuid4().hex[:12]}), f".new-{uuid.uuid4().hex}"
        place = f"{number:012d}"
        self.files.mkdirs(self._path(f"{draft}/{name}"))
        self.files.rename(self._path(draft), self._path(place))
        if self.files.exists(self._path(f"{place}/{name}")):
            return True
        # A taken place leaves the draft where it was, or takes it in as a folder of its own.
        for left in (draft, f"{place}/{draft}"):
            self.files.delete(self._path(left), True)
        return False
