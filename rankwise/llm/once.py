"""What each Python process makes once for the stage it works on."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark import TaskContext


def once(make: Callable, *args: Any) -> Any:
    """``make(*args)``, made at the first call in this process and stage.

    Functions of this package travel to Python workers by value, so their globals would be
    sent along and start afresh with each task. What is made here is never sent, and all
    tasks of a worker share it. Workers outlive their stage: when a later stage makes
    something, whatever that stage has not used itself is let go.
    """
    made = vars(sys.modules["__main__"]).setdefault("_rankwise_made", {})
    task = TaskContext.get()
    stage = task.stageId() if task else None
    key = (make.__module__, make.__qualname__, *args)
    if key not in made:
        for old in [k for k, (used, _) in made.items() if used != stage]:
            del made[old]
        made[key] = (stage, make(*args))
    elif made[key][0] != stage:
        made[key] = (stage, made[key][1])
    return made[key][1]
