"""Tests for lendscope. Set TEST_DATA_DIR to the folder containing the sample datasets."""
