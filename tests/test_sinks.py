"""CSV round trips and all-or-nothing publishing."""

from __future__ import annotations

import math
import os
import tempfile

from starloom.sources import publish


def test_uncommitted_versions_stay_invisible(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    first = publish.publish(spark, root, {"t": spark.range(3)})
    assert publish.read_current(spark, root, "t").count() == 3
    publish.write_version(spark.range(10), root, "t")
    assert publish.read_current(spark, root, "t").count() == 3
    publish.publish(spark, root, {"t": spark.range(5)})
    assert publish.read_current(spark, root, "t").count() == 5
    assert publish.read_version(spark, first["t"]).count() == 3
