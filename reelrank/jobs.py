"""Registry of jobs and streaming queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from reelrank.plans import (
    audience,
    audits,
    evaluation,
    exports,
    ingest,
    nearline,
    neighbors,
    offline,
    selection,
    serving,
    training,
    workflows,
)
from reelrank.streaming import attribution, feedback, monitors, online
from reelrank.streaming import ingest as live_ingest
from reelrank.streaming import nearline as live_nearline

_BUILD_MODULES = (
    workflows,
    ingest,
    exports,
    training,
    selection,
    offline,
    neighbors,
    nearline,
    serving,
)
_REPORTING_MODULES = (evaluation, audits, audience)
_STREAMING_MODULES = (
    live_nearline,
    feedback,
    online,
    live_ingest,
    monitors,
    attribution,
)


def _discover_functions(
    modules: tuple[ModuleType, ...], first_parameter: str
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == first_parameter
    }


# Functions that take (spark, data_dir), run to completion and return a DataFrame.
JOBS = _discover_functions(
    _BUILD_MODULES + _REPORTING_MODULES + _STREAMING_MODULES, "spark"
)

# Functions that take a workspace and streaming DataFrames and return an active StreamingQuery.
STREAMS = {
    name.removeprefix("start_"): start_fn
    for name, start_fn in _discover_functions(_STREAMING_MODULES, "workspace").items()
}
