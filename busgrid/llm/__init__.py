"""Preparation of language-model training data on Spark.

Each module holds one operator with its own general interface; `jobs` applies
them to a folder of stored tables. Nothing else in the library imports this
package.
"""
