"""Three-dimensional geometry on scalar columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pqrmill.functions.numbers import is_finite

AXES = ("x", "y", "z")


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places so that floating-point noise does not affect comparisons."""
    return F.rint(value * 1e9) / 1e9


def has_finite_position() -> Column:
    """Check that the x, y and z columns are all finite."""
    return is_finite("x") & is_finite("y") & is_finite("z")


@dataclass(frozen=True, eq=False)
class Vector:
    """A 3D point or direction represented by three columns."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def named(cls, prefix: str = "") -> Vector:
        """Build a vector from the columns `<prefix>x`, `<prefix>y` and `<prefix>z`."""
        return cls(*(F.col(prefix + axis) for axis in AXES))

    def alias(self, prefix: str = "") -> list[Column]:
        return [component.alias(prefix + axis) for axis, component in zip(AXES, self)]

    def __iter__(self):
        return iter((self.x, self.y, self.z))

    def __sub__(self, other: Vector) -> Vector:
        return Vector(self.x - other.x, self.y - other.y, self.z - other.z)

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return F.sqrt(self.dot(self))

    def distance(self, other: Vector) -> Column:
        """Return the Euclidean distance, rounded to nine decimal places."""
        return round_for_comparison((self - other).length())

    def angle(self, other: Vector) -> Column:
        """Return the angle between the vectors in degrees, numerically stable near 0 and 180."""
        return F.degrees(F.atan2(self.cross(other).length(), self.dot(other)))


def torsion_angle(first: Vector, middle: Vector, last: Vector) -> Column:
    """Return the signed dihedral angle in radians defined by three consecutive bond vectors."""
    second_normal = middle.cross(last)
    return F.atan2(
        middle.length() * first.dot(second_normal),
        first.cross(middle).dot(second_normal),
    )
