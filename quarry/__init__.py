"""quarry: Spark-native jobs for shop-event features and a purchase model,
portfolio risk and allocation, and fixed-window request admission."""

__all__ = ["session"]
