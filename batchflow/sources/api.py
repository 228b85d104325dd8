"""A limit/skip paged JSON API as a Spark data source.

Pages are fetched on the executors: the offsets are split into contiguous
ranges, one input partition each, and every task fetches its own pages.  Each
row is ``(page_offset, body)`` with the body exactly as served.  Any failed
request, non-2xx status or timeout fails the task and so the scan; a short or
empty page does not stop it, since the requested offsets are fixed up front.

Usage::

    register(spark)
    pages = (spark.read.format("paged_json_api")
             .option("url_template", "https://host/products?limit={limit}&skip={skip}")
             .option("offsets", "0,100")      # or .option("total", 200)
             .option("page_size", 100)
             .load())

Every action fetches the pages again, so land them (for example with
``sinks.jsonl.write_jsonl``) before using them twice.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_offset bigint, body string"


class PageRange(InputPartition):
    def __init__(self, offsets):
        self.offsets = list(offsets)


def fetch_page(url: str, timeout: float) -> str:
    """GET one page and return its text; raises on any error or non-2xx status."""
    import urllib.request

    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None) or resp.getcode() or 200
        if not 200 <= int(status) < 300:
            raise OSError(f"HTTP {status} for {url}")
        data = resp.read()
    return data.decode("utf-8")


class PagedApiReader(DataSourceReader):
    def __init__(self, options):
        self.url_template = options["url_template"]
        self.page_size = int(options.get("page_size", 100))
        self.timeout = float(options.get("timeout", 30))
        if "offsets" in options:
            self.offsets = [int(x) for x in str(options["offsets"]).split(",") if x.strip()]
        else:
            total = int(options["total"])
            self.offsets = list(range(0, total, self.page_size))
        self.max_partitions = int(options.get("max_partitions", 64))

    def partitions(self):
        if not self.offsets:
            return [PageRange([])]
        n = max(1, min(self.max_partitions, len(self.offsets)))
        size = -(-len(self.offsets) // n)
        return [PageRange(self.offsets[i:i + size]) for i in range(0, len(self.offsets), size)]

    def read(self, partition):
        import pyarrow as pa

        # One batch per page: Spark would gather thousands of plain rows, and so of bodies, before passing any on.
        for skip in partition.offsets:
            url = self.url_template.format(limit=self.page_size, skip=skip)
            yield pa.record_batch({"page_offset": pa.array([skip], pa.int64()),
                                   "body": pa.array([fetch_page(url, self.timeout)], pa.string())})


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_json_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiDataSource)


def read_pages(spark, url_template: str, page_size: int = 100, total: int | None = None,
               offsets=None, timeout: float = 30, max_partitions: int = 64):
    """The pages of one API run: ``page_offset bigint, body string``."""
    register(spark)
    reader = (spark.read.format("paged_json_api")
              .option("url_template", url_template)
              .option("page_size", page_size)
              .option("timeout", timeout)
              .option("max_partitions", max_partitions))
    if offsets is not None:
        reader = reader.option("offsets", ",".join(str(int(o)) for o in offsets))
    else:
        reader = reader.option("total", int(total))
    return reader.load()
