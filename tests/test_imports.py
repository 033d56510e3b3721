"""Every module of the package imports on its own."""

import importlib
import pkgutil

import adfunnel


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(adfunnel.__path__, "adfunnel.")]
    assert "adfunnel.plans.reports" in names and "adfunnel.streaming.jobs" in names
    for name in names:
        importlib.import_module(name)
