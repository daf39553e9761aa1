"""Release freed memory to the operating system.

Allocators retain freed memory, which still counts against a container's limit. Without an explicit
release, a long-lived driver or worker would hold on to each job's peak memory indefinitely.
"""

from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


def release_python_memory() -> None:
    """Release memory freed by Arrow and NumPy in this process."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_driver_memory() -> None:
    """Release Python and off-heap JVM memory freed on the driver after planning and fitting.

    This is a one-off equivalent of `-XX:TrimNativeHeapInterval`, for sessions started without that
    option. The JVM trim is a no-op if the diagnostic command is unsupported.
    """
    release_python_memory()
    gateway = SparkContext._gateway
    jvm = gateway.jvm
    invoke_args = gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Reflect on the public interface, as Py4J would use the MBean server's non-public class.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
