"""Test data builders, and slow but simple reference implementations to check the Spark jobs against."""
