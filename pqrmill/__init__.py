"""Convert and analyse a corpus of coated-nanoparticle structures with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
