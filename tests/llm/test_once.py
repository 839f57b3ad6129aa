from pyspark import cloudpickle

from rankwise.llm import text
from rankwise.llm.once import once


def made(size):
    return bytearray(size)


def test_things_are_made_once_for_each_argument():
    assert once(made, 3) is once(made, 3)
    assert len(once(made, 4)) == 4


def test_functions_travel_without_what_was_made():
    text._power(text._BASE, 10)
    assert len(cloudpickle.dumps(text.words)) < 100_000
