"""Word association, word similarity and relatedness classification on Apache Spark."""
