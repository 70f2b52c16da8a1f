"""staylens: hospital-stay feature engineering and length-of-stay modelling on Spark.

Turns raw admission, service, diagnosis, procedure, medication, DRG and
measurement tables into per-admission feature tables, prepares them as
numeric model inputs, and trains and evaluates regression forests with MLlib.
"""

__version__ = "0.1.0"
