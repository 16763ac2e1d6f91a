from tests.support.fixtures import expected, folder, settings, spark, spread_out

__all__ = ["expected", "folder", "settings", "spark", "spread_out"]
