"""Residue names, atom names and ligand sizes that define a type of coated particle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CORE = "core"
PROTONATED = "protonated"
UNPROTONATED = "unprotonated"
DROPPED = "dropped"


@dataclass(frozen=True)
class Particle:
    """A core with amine ligands. The defaults describe silica coated with aminopropyl groups."""

    core: str = "COR"
    ligand: str = "APT"
    core_chain: str = "A"
    ligand_chain: str = "B"
    protonated_size: int = 13
    unprotonated_size: int = 12
    # The four heavy atoms of a ligand, from the one bound to the core to the amine nitrogen.
    backbone: Sequence[str] = ("C1", "C2", "C3", "N")
    # The hydrogens of each backbone atom. The last hydrogen is present only in protonated ligands.
    hydrogens: Sequence[Sequence[str]] = (
        ("H11", "H12"),
        ("H21", "H22"),
        ("H31", "H32"),
        ("HN1", "HN2", "HN3"),
    )
    amine_hydrogen: str = "HN1"
    counter_ion: str = "CL"

    @property
    def root_atom(self) -> str:
        return self.backbone[0]

    @property
    def amine_atom(self) -> str:
        return self.backbone[-1]

    @property
    def proton(self) -> str:
        return self.hydrogens[-1][-1]

    def is_core(self, residue_name_col: str = "residue_name") -> Column:
        return F.col(residue_name_col) == self.core

    def is_ligand(self, residue_name_col: str = "residue_name") -> Column:
        return F.col(residue_name_col) == self.ligand

    def state(self, n_atoms: Column) -> Column:
        """Map a ligand's atom count to its protonation state."""
        return (
            F.when(n_atoms == self.protonated_size, PROTONATED)
            .when(n_atoms == self.unprotonated_size, UNPROTONATED)
            .otherwise(DROPPED)
        )

    def chain(self) -> Column:
        """Return an atom's output chain ID, or null if it is neither a core nor a ligand atom."""
        return F.when(self.is_core(), self.core_chain).when(
            self.is_ligand(), self.ligand_chain
        )


AMINE_SILICA = Particle()
