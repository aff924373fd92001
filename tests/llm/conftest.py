from tests.conftest import data_dir, spark  # the same session as the other tests

__all__ = ["data_dir", "spark"]
