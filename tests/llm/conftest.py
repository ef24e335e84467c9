from tests.conftest import data_root, spark  # the same session and data folder as the other tests

__all__ = ["data_root", "spark"]
