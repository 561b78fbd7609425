"""DataFrame -> DataFrame building blocks over a :class:`hydrogrid.case.Case`."""
