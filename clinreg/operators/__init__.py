"""DataFrame-to-DataFrame operators: profiling, transforms, splitting, fitting, evaluation, scoring."""
