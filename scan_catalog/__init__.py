"""Spark jobs for cataloguing and publishing an archive of scanned documents.

The library inventories file trees, merges walks into an image catalog, gives
each survey polygon ordered links to its document's scans, audits those links,
and converts the archive to a mirrored tree of PDFs, all as DataFrame and
Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _send_code_to_workers() -> None:
    """Pickle this package's functions and classes by value for Python workers.

    Executor-side steps (tree walks, file writes, converters) then run without
    the package being installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_send_code_to_workers()
