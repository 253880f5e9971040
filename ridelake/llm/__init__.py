"""Operators that prepare text, pages, vectors and dialogues for model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the tables of a data folder.  Nothing else in the library imports this
package.
"""
