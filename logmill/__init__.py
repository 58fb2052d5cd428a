"""logmill: batch joins, Bloom filters, sorts, samples and codecs for log data on Spark.

Every operator is a function over DataFrames that leaves planning and
execution to Spark.  Subpackages:

* ``functions`` - column expressions (tokenising, hashing);
* ``sources`` - text, compressed, archive, SequenceFile and export readers/writers;
* ``operators`` - joins, Bloom filters, sorts, sampling, prefix sums, cell tables;
* ``plans`` - the jobs, each taking the folder of input tables;
* ``streaming`` - the same jobs over streams of arriving lines and files.
"""
