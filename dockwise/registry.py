"""Query registry. A query is a public function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockwise.analytics import queries as analytics
from dockwise.models import queries as models
from dockwise.plans import queries as plans
from dockwise.quality import queries as quality
from dockwise.sources import queries as sources
from dockwise.spatial import queries as spatial
from dockwise.streaming import queries as streaming
from dockwise.transforms import queries as transforms

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sources,
        transforms,
        quality,
        plans,
        analytics,
        spatial,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
